"""DataFrame-to-DataFrame operators that the jobs in ``chargeatlas.plans`` compose."""
