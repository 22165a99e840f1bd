"""Analyses of OEE, downtime, parts and operators."""
