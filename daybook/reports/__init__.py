"""Read-only analyses of orders, site activity and scheduler monitoring."""
