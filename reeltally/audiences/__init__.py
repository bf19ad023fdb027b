"""Audience overlap analyses: compare movies by shared users, and accounts by shared movies."""
