"""What jobs need from the cluster: a session, concurrency, files and a shared folder."""
