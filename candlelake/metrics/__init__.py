"""Named measures and dimensions over Silver tables, and the JSON requests that dashboards use to query them."""
