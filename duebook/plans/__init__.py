"""Multi-step jobs that load staged files into warehouse tables."""
