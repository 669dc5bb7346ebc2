"""Session set-up, shared storage and sizing: what every job needs from the cluster it runs on."""
