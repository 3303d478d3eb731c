"""End-to-end jobs and table maintenance."""
