"""Writers for the job's documents."""
