"""Named queries and batch jobs: each takes a session and an extract folder."""
