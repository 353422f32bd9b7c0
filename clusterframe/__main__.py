from clusterframe.cli import main

main()
