"""Risk models that predict late deliveries and parts falling to safety stock within 14 days."""
