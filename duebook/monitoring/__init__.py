"""Pipeline health monitoring: run history, audit requests and staged files."""
