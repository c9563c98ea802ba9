"""What every layer needs from the cluster: the session, its file system and the shared scratch folder."""
