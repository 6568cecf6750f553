"""Plans: reports over the star, the end-to-end pipeline, and one job per published query."""
