"""Publisher-agnostic jobs that decode documents and extract elements, links and tables."""
