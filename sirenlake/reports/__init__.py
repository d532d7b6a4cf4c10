"""Analyses of demand, triage, response times, workload and geography."""
