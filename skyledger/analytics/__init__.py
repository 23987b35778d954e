"""Analyses of airlines, airports, routes and aircraft.

Unless otherwise noted, ``flights`` has one row per flight, as returned by ``latest_flights``.
"""
