"""The five classifier families and the model bundle that packages a classifier with its features and labels."""
