"""Jobs that compute the maximum temperature per device and minute."""
