"""Multi-stage jobs that build and publish the tables behind the dashboard."""
