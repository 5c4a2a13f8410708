"""End-to-end pipeline from uploaded vendor files to linked listings and profiles."""
