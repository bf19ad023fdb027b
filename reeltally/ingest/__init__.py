"""Jobs that load raw deliveries into typed tables and report why records were rejected."""
