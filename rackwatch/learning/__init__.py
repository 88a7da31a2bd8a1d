"""Models trained on readings: power and thermal regression, workload clustering and fault scoring."""
