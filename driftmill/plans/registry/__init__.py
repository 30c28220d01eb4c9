"""Model registry plans: run reports, stage transitions and maintenance."""
