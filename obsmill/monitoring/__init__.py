"""Feed health monitoring: brokers, publishers, mirrors and delivery latency."""
