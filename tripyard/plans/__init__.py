"""Multi-step jobs: typing and loading, warehouse builds and refreshes."""
