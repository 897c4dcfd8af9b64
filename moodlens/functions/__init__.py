"""Column functions: ``Column -> Column`` building blocks shared by the jobs."""
