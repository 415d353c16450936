"""The warehouse models, reports, checks and jobs, composed from operators."""
