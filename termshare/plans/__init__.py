"""Multi-step plans: the loads between layers and the jobs built on them."""
