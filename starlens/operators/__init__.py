"""DataFrame -> DataFrame jobs, shared by batch and streaming plans."""
