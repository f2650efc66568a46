"""DataFrame -> DataFrame transformations of ad logs, shared by batch and streaming jobs."""
