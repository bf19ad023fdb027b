"""Table maintenance jobs: cleaning, incremental updates and layout optimization."""
