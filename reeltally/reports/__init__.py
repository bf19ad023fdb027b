"""Read-only reports on titles, activity over time and raters."""
