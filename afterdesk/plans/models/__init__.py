"""Models trained on the exports to predict findings and detect issues that the rules miss."""
