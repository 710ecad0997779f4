"""Reports over check-ins and messages, implemented as DataFrame transformations."""
