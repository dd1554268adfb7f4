"""Jobs over whole tables: training with the model store, writing jobs and the named queries."""
