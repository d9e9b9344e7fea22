"""Load plans that define an entity's layers and how deliveries are processed through them."""
