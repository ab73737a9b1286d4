"""Analytical reports built on the silver layer and the warehouse."""
