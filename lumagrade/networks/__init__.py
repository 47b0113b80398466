"""Inference for saved networks, defined as ONNX graphs and run with ONNX Runtime inside Spark tasks."""
