"""Change history of requests and agencies across pulls."""
