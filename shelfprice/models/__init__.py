"""Models trained on the catalog. Predictive models are evaluated on held-out data."""
