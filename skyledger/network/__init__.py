"""Graph analysis of the airport network formed by flights."""
