"""Reports that supplement the layer jobs: compliance, deadlines, durations, workload and flow."""
