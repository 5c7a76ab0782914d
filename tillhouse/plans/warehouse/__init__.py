"""Load runs into the warehouse and build the star schema."""
