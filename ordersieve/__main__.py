from ordersieve.cli import main

main()
