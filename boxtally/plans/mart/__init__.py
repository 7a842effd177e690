"""Build and publish the draft mart: chart snapshots joined with four manually maintained sheets."""
