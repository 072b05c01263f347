"""Jobs that process table cells scraped by browser sessions."""
