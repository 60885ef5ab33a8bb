"""Statistical modelling jobs: cycles, forecasts, an activity index and label suggestions."""
