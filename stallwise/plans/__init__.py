"""End-to-end jobs for a scheduler to run. Each job overwrites the output of its previous run."""
