"""DataFrame transformations for the revenue model, from staging to the executive summary."""
