"""Jobs composed from the operators: staging, marts, reconciliation, forecast, risk, reports and audits."""
