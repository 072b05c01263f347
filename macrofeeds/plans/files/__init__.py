"""Jobs for downloading, validating, archiving and tracking files."""
