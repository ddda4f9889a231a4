"""Statistical and machine learning models of routers, services and customers."""
