"""Reusable DataFrame operators: parse, aggregate, order, route and user hooks."""
