"""Native column expressions. Unreadable input gives null and never fails a job."""
