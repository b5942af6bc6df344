"""Table pipelines: cleaning (silver), star schema (gold), reports and loads."""
