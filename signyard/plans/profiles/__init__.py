"""Site profiles: batched calls to a profile service, the profile store and run reports."""
