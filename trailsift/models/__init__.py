"""Models trained on the cluster. Only their fixed-size parameters are collected to the driver."""
