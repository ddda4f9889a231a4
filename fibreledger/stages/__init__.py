"""Pipeline stages from raw feeds to the monthly portfolio, as lazy DataFrame transformations."""
