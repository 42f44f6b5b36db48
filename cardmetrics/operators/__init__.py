"""DataFrame-to-DataFrame operators: staging, the transaction join, marts, reports and checks."""
