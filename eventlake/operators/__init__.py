"""DataFrame -> DataFrame logic, one module per area: clickstream, funnel,
ad reports, ad tags, recommend, traffic, liveness and text."""
