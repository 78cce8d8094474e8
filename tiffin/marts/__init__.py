"""Data marts that drive payouts: the courier ledger and the restaurant settlement report."""
