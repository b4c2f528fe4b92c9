"""Composed jobs: the intermediate tables of a fleet and the queries over them."""
