"""Table jobs: bronze, silver and gold layers, reports, scenarios and refreshes."""
