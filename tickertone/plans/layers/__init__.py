"""Jobs that write the data lake: Bronze, Silver, Gold and the chart series."""
