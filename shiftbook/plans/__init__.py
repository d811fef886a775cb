"""Multi-step jobs that load and maintain the warehouse tables."""
