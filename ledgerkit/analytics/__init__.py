"""Analytics on warehouse tables: holders, prices, address graphs and senders."""
