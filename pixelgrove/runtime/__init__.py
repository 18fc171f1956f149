"""What every job needs from the cluster: a session, shared storage and this code on executors."""
