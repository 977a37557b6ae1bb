"""The layer jobs (Bronze, holidays, Silver, Gold and reports) and the pipeline that runs them."""
