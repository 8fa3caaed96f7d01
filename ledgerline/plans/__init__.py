"""Query plans: the warehouse loads, views, questions, dashboard measures and analyses."""
